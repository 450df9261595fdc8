"""DataFrame-to-DataFrame operators.

- ``rollup``: readings to windows (Silver), Silver to per-client gold.
- ``reports``: dashboard tables, rankings and the Silver profile.
- ``forecast`` and ``trend_seasonal``: per-device forecasts.
- ``alerts``: threshold alerts and alert reports.
- ``isolation_forest`` and ``outliers``: outlier scores, flags and reports.
- ``health``: data-file listings and freshness checks.
- ``validation``: undecodable records, late readings, stream-versus-backfill gaps.
- ``diagnostics``: ingest lag, flags against labels, held-out forecast error.
- ``quantiles`` and ``ordering``: distributed exact quantiles and positions.
"""
