"""PySpark jobs that compute behavioural features and risk scores for mobile subscribers."""

__version__ = "0.1.0"
