"""convoflow: Spark jobs for chatbot question-and-answer logs.

The package ingests landed feed records and spreadsheet exports, fingerprints,
numbers and deduplicates messages, labels questions (stock question, in-app
click), audits and repairs the stored log, pairs questions with answers,
searches passage embeddings and trains text classifiers - all as Spark
DataFrame plans.

Layout:
  sources/    readers with declared schemas (tables, feed JSON, exports, CSV)
  functions/  Column expressions (fingerprints, ids, time, text, scores)
  operators/  DataFrame -> DataFrame transforms, one per unit of work
  plans/      composed jobs over a table folder, and the writable log store
  streaming/  Structured Streaming versions of the ingest and labelling jobs
"""

__version__ = "0.1.0"
