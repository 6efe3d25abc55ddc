"""Structured Streaming jobs: feed ingest, labelling and export file loads.

Each stream runs the batch job of the same name inside ``foreachBatch``.
The state is the store's tables (fingerprints, per-day maxima, labelled ids),
so no watermark or state store is involved, and a replayed micro-batch is
harmless: every write is guarded by an anti join against the table it
appends to. Checkpoints make a restart resume after the last committed batch.
"""

__all__ = []
