"""Jobs that write: landing the raw layer, promoting Silver, publishing Gold."""
