"""Published extracts and the monthly pipeline that builds them from landed archives."""
