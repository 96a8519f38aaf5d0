"""Operations of a training-data pipeline: scans, deduplication, search, classification, mixing, packing."""
