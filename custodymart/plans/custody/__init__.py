"""Reports on detained populations, length of custody and release outcomes across all facilities."""
