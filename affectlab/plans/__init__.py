"""End-to-end jobs taking ``(spark, root)``; ``root`` holds the input tables."""
