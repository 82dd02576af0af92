-- uses: logged_markers
SELECT * EXCLUDE (pos) FROM logged_markers
