"""Web archives in the WARC format (ISO 28500), written with payload deduplication and read in parallel byte ranges."""

from ripeness.llm.warc.reader import read_archives, read_warc, resolve_revisits
from ripeness.llm.warc.writer import write_warc

__all__ = ["read_archives", "read_warc", "resolve_revisits", "write_warc"]
