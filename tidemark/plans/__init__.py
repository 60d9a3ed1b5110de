"""The jobs. Each report or table has a function ``name(spark, data_dir)``
that reads the input tables from ``data_dir`` and returns a DataFrame.

* ``lifecycle``   -- monthly starts, stops, net growth and their breakdowns
* ``loads``       -- cleaned, typed loads of the raw feeds
* ``features``    -- event reach, lagged indicators, the modelling table
* ``series_models`` -- Holt-Winters, least squares, regressions with AR and
  automatically chosen ARIMA errors, backtests and residual diagnostics
* ``refresh``     -- incremental upkeep of the monthly tables
"""
