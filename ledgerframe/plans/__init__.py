"""Write jobs: line stores, keyed merges, imports and exports."""
