"""Reusable DataFrame operators.

* ``versions``  -- latest version per key, version ranks, duplicate audits
* ``series``    -- month indexes, calendar lags, gap-free calendars, splits
* ``stats``     -- correlations, autocorrelation, Ljung-Box, accuracy
* ``holt_winters``, ``regression``, ``arima`` -- grouped model fits
"""
