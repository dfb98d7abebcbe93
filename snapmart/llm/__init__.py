"""Preparing text corpora for training language models.

Every operator takes DataFrames with an integer ``doc_id`` and a string
``text`` column and works on whole texts:

* ``quality``: threshold rules on length, symbols, stop words and lines;
* ``line_runs``: removes later copies of repeated runs of lines;
* ``sentence_spans``: removes later copies of repeated runs of sentences;
* ``simhash``: groups near copies by fingerprint distance;
* ``overlap``: finds benchmark passages inside documents;
* ``disclosure``: finds personal data and the terms that give it away;
* ``toxicity``: learns to score texts from few confirmed examples;
* ``token_counts``: counts unigram tokens without building them;
* ``packing``: packs token sequences of a fixed length;
* ``sharding``: splits a corpus into shards of bounded size.

Other packages of this library do not depend on this one.
"""
