"""Trade surveillance and daily PnL reporting on Spark.

Validate stored equity trades, flag position-limit, exposure-cap and
rolling trade-frequency breaches, keep a breach log that is safe to rerun,
and report cash-flow PnL per trader and symbol with breach counts.
"""

__version__ = "0.1.0"
