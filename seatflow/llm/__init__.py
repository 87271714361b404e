"""Operators that prepare large text corpora for model training: rules and
classifiers for quality, language, toxicity and secrets, removal of repeated
text, decontamination, sharding and mixing. Nothing else in the library
depends on this subpackage."""
