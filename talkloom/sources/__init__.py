"""Reading and writing: input tables, CSV extracts and document collections."""
