"""Column functions and a lightweight HTML parser that runs inside extraction tasks."""
