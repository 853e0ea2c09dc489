"""Preparing text corpora for language-model training.

One module per operation. Each operator takes DataFrames and column names and returns a DataFrame;
``queries`` holds the named jobs that read a folder of tables.

* ``quality``    — threshold rules over length, symbols, stop words and lines
* ``simhash``    — near-duplicate documents by SimHash distance
* ``passages``   — long word passages that repeat across documents
* ``mixing``     — drawing documents so that sources reach target weights
* ``bpe``        — byte-pair encoding and decoding of whole texts
* ``chat``       — conversations as training text, with an exact way back
* ``warc``       — sharded WARC archives and their reader
* ``lattice``    — text probability over all subword segmentations
* ``urls``       — allow and block rules for URLs, held in Bloom filter cascades
* ``embeddings`` — near-duplicate vectors by cross-polytope hashing
* ``infilling``  — texts rearranged for filling gaps
* ``tries``      — openings that conversations share
* ``sketches``   — document fingerprints that tell how much of one text stands in another
"""
