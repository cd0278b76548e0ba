"""Jobs over a data folder: each takes (spark, folder, **parameters) and returns a DataFrame.

A data folder holds the feed's tables as `<name>.parquet` (see
`tickbars.sources.tables`). Jobs that keep tables, quarantines or sinks write
them under the session's shared checkpoint folder and return what they wrote.
"""
