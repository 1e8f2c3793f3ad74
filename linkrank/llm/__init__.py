"""Preparing crawled text for training language models.

Each module holds one operation on a table of documents (``doc_id``, ``text``
and any other columns). Operators take and return DataFrames, work on whole
texts and never move the corpus, or a group of equal rows, through one task.

* ``secrets``, ``pii``            -- find credentials and personal data
* ``language``, ``quality``       -- classify documents
* ``exact``, ``simhash``          -- find equal and nearly equal documents
* ``suffixes``, ``passages``      -- find long strings that documents share
* ``decontaminate``               -- find documents that hold benchmark items
* ``packing``                     -- cut token ids into training sequences
* ``toxicity``                    -- score documents by their most toxic passages
* ``negatives``, ``turns``        -- mine hard negatives, repair conversations

A missing text counts as an empty one everywhere.
"""
