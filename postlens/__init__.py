"""postlens: sentiment and topic analytics for forum posts, built on Spark DataFrames.

The library turns scraped retail-forum posts into lemmatised text, style and lexicon
tags, topic flags and a sentiment label, and answers the reporting questions a
dashboard asks of them (KPIs, daily trends, topic rankings, previews).

Layout:

* ``postlens.functions``  - Column expressions (text cleaning, dates, post-level tags, score math)
* ``postlens.sources``    - readers and writers for post files and stage tables
* ``postlens.operators``  - DataFrame operators (tokens, annotation, labels, sketches, checks)
* ``postlens.plans``      - whole jobs: preprocess, score, report, and table-level entry points
* ``postlens.streaming``  - incremental preprocessing and streaming aggregates
"""

from postlens.profile import Profile, RUSSIAN_LETTERS, WIDE_LETTERS

__all__ = ["Profile", "RUSSIAN_LETTERS", "WIDE_LETTERS"]
__version__ = "0.1.0"
