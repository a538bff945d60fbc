"""Raw table schemas, readers, the customer JSON envelope parser and sinks."""
