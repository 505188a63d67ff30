"""marketlens: Spark-native market data ETL and trade surveillance.

Two workloads share one package:

* quote ETL: landed HTTP responses of a rate service become an hourly rate
  series and a daily history, incrementally and safely across reruns;
* trade surveillance: MT4 and MT5 trade logs are searched for sub-minute
  trades, opposite trades opened seconds apart and accounts that trade
  against each other.

Every job is a DataFrame plan; see ``marketlens.plans`` for the jobs and
``marketlens.streaming`` for their Structured Streaming forms.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
