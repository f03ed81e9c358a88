"""The post jobs as Structured Streaming queries that can be stopped and resumed at any time."""
