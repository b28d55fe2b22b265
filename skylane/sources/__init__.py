"""Readers and writers at the edges: work lists, the connection lake, fare
pages and files, delimited text and first-write-wins stores."""
