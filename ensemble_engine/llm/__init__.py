"""Preparing text for training language models: counting tokens, cleaning, removing
duplicates and benchmark passages, mixing sources, sharding and writing record files.

Every module works on any DataFrame with an id and a text column; nothing outside this
package depends on it.
"""
