"""Jobs that chain the operators between sources and sinks: bronze to silver, silver to gold, files to gold."""
