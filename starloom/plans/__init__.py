"""Jobs composed from the operators: cleaners, the star model, loads, the warehouse
run and the reports over it."""
