SELECT unnest(['Cargo', 'NPM', 'Packagist', 'Rubygems']) AS ecosystem
