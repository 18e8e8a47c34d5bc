"""Readers and writers: export files, price pages, catalogs, stored datasets."""
