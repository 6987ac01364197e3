"""Sources and sinks: the message topic, stored tables, history exports, synthetic data, the catalog."""
