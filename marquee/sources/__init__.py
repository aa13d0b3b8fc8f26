"""Reading and writing: landed files, snapshots, archives and event sinks."""
