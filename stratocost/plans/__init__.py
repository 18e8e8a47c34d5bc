"""End-to-end jobs that wire tables in a folder to the operators."""
