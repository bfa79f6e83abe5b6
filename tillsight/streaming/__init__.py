"""Live tables maintained by Structured Streaming, and utilities to replay historical data into them."""
