"""Split an RDF graph into one named graph per root entity, on Spark.

A root (for example a patient) is the subject of a marker predicate. Every
other term belongs to the nearest root that reaches it along
subject-to-object edges, ties going to the smallest root IRI, and every
statement belongs to the owner of its subject. The package parses N-Triples
into DataFrames, labels the graph with that ownership, and writes one
N-Quads file per root.

Layout:

* ``functions``  column expressions: the N-Triples term grammar, tags, names.
* ``sources``    readers and writers: line tables, tab-separated tables,
                 N-Triples folders and the one-file-per-root N-Quads sink.
* ``operators``  DataFrame operators: parsing, encoding, ownership, reach,
                 profiles and sketches.
* ``plans``      the jobs users run: encode, label, export, the end-to-end
                 split, incremental maintenance and reports.
* ``streaming``  Structured Streaming versions of the delivery-driven jobs.
"""

DEFAULT_MARKER = "cdm#demography"

__all__ = ["DEFAULT_MARKER"]
