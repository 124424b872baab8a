"""Data quality audits for delivered files, raw values and rows dropped during cleaning."""
