"""Readers: file listings (photos, tag files), label files and folders of parquet tables."""

from tagsight.sources.files import latest_versions, read_file_listing, scan_files, scan_images, scan_tag_files
from tagsight.sources.labels import class_names, class_synsets, read_label_file, synset_names
from tagsight.sources.tables import TableSet, tables_from_files

__all__ = [
    "TableSet",
    "class_names",
    "class_synsets",
    "latest_versions",
    "read_file_listing",
    "read_label_file",
    "scan_files",
    "scan_images",
    "scan_tag_files",
    "synset_names",
    "tables_from_files",
]
