"""Operations of a training-data pipeline: de-duplication, tokens, packing, filters and search."""
