"""Jobs that turn a table of documents into training data: language
identification, deduplication, decontamination, scans for personal data and
licences, language-model scores, sharding and packing.

Every operator takes a DataFrame with at least ``doc_id`` and ``text`` and
reads whole texts.  Nothing outside this subpackage imports it.
"""
