"""Preparation of text for language-model training: cleaning, de-duplication,
mixing, packing and sharding of document collections of any size.
"""
