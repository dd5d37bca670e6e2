"""Build and publish the geocoded office directory from stored listing pages."""
