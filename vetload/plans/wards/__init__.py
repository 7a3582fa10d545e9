"""Hospital stay jobs: care types, bed occupancy and care episodes."""
