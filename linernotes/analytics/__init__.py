"""Analytics reports over the warehouse tables. Every report counts duplicate rows only once."""
