"""Import the legacy system's dump, which stores timestamps as epoch seconds and monetary amounts in quota units."""
