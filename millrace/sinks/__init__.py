"""Writers for file exports, databases, rejected rows and the error log."""
