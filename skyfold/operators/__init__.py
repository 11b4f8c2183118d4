"""DataFrame-to-DataFrame building blocks. Operators take the rows they work
on and never create a session, read a path or collect rows to the driver."""
