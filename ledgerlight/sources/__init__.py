"""Where jobs read and write: named Parquet tables (``tables``), CSV logs
that read back exactly (``csv``), and typed staging tables and views
(``staging``)."""
