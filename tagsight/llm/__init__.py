"""Operators that prepare text corpora for training language models; each module holds one of them."""
