"""Join and grouping keys for the curated tables.

A package name is unique only within its ecosystem. The name comes first because Spark sorts fastest on
the leading column, and `ecosystem` has too low a cardinality (four values) to be a useful sort prefix.
"""

PACKAGE_KEY = ["package", "ecosystem"]
SOURCE_KEY = ["source", "ecosystem"]
TARGET_KEY = ["target", "ecosystem"]
SOURCE_RELEASE_KEY = ["source", "version", "ecosystem"]
SOURCE_TARGET_KEY = ["source", "target", "ecosystem"]
REQUIREMENT_KEY = ["requirement", "ecosystem"]
