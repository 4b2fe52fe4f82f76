"""Where records come from: stored tables, or a Kafka cluster."""
