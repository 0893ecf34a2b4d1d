"""Small statistical models of the catalog and its sales, fitted and applied as DataFrame plans."""
