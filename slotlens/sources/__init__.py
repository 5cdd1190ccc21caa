"""Reading the clinic tables and publishing report snapshots."""
