"""End-to-end jobs over a folder of input tables.

Every function here takes (spark, root), reads the raw tables it needs from
`root` and returns a DataFrame; nothing is collected.
"""
