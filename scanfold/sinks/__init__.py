"""Writers and stores: CSV and workbook exports, per-run snapshots, the finding history, routed files."""
