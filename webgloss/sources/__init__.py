"""Table readers and writers for files, directories, manifests and URLs."""
