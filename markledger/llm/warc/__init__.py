"""Web archives in the WARC format (ISO 28500): a writer and a corruption-tolerant reader."""
