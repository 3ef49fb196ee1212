FROM summary
