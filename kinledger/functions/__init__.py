"""Column expressions. All run in the JVM except the string similarity and Unicode normalisation UDFs."""
