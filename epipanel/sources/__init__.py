"""Feed schemas, readers and writers, and the published table store."""
