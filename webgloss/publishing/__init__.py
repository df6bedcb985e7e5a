"""Jobs that publish and maintain tables derived from indexes and annotations."""
