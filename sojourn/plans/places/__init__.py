"""Hotel proximity analysis and entity resolution for listings."""
