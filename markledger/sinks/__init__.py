"""Writers for CSV reports, xlsx workbooks and tables maintained by upserts."""
