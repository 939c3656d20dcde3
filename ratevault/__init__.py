"""An exchange-rate warehouse on Spark with landing, staging, Data Vault and data mart layers."""

__version__ = "0.1.0"
