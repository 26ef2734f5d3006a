"""DataFrame operators: joins, KPIs, integrity checks, validation, loading, serving."""
