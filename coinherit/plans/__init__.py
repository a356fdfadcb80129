"""End-to-end jobs that read and write files, composed from sources and operators."""
