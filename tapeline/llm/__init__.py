"""Training-data operators over text tables: cleaning, deduplication, scoring,
counting, packing and sharding. Each module holds one operator and the job that
applies it to a folder of tables."""
