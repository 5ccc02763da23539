"""Reading inputs and writing outputs.

``tables`` reads Parquet line tables, ``files`` raw text and binary files
(including line tables with exact byte offsets), ``readers`` typed
key/value, delimited, fixed-width and sensor files, ``sinks`` text and
routed outputs, ``container`` packed binary files, and ``storage`` lists
folders on any Hadoop-compatible file system.
"""
