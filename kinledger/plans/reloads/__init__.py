"""Jobs that coordinate full reloads with the running stream."""
