"""postpulse: Spark jobs for aggregate analysis of online mental-health discussion.

The library turns fetched community posts into three families of results:

* extract  - current posts, community selection, listings, keyword relevance,
             cleaned text and per-community statistics;
* classify - lexicon sentiment, rule-based concern tiers, TF-IDF terms and
             their summaries;
* locate   - gazetteer place mentions, geocoding, weighted heat points, the
             location report and map data.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, joins, aggregates and windows; ``postpulse.plans`` wires them into
jobs that read a folder of Parquet tables.  The concern tiers are keyword
heuristics for aggregate research, not clinical assessments.
"""

__version__ = "0.1.0"
